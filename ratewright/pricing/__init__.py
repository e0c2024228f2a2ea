"""Statistical models built on the book's experience: relativities, scores, regions and rate changes."""
