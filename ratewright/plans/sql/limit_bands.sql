-- The band and report label of each listed limit, prior-limit class and experience group.
SELECT * FROM (VALUES
    ('Low', 'D Low', 'Low', 'L', ['10000', '15,000/30,000', '20,000/40,000', '25,000/50,000', '35,000/70,000', 'No limit']),
    ('Medium', 'C Medium', 'MED', 'M', ['100,000 CSL', '35,000/80,000', '50,000/100,000']),
    ('High', 'B High', 'High', 'H', ['100,000/300,000', '300,000 CSL']),
    ('Very High', 'A Very High', 'VeryHigh', 'VH', ['250,000/500,000', '500,000/500,000', '500,000 CSL'])
) bands(band, label, prior_class, experience, limits)
