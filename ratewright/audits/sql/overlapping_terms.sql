-- uses: term_spans
SELECT pol_num, a.pol_pk AS pol_pk_a, b.pol_pk AS pol_pk_b,
       greatest(a.start_dt, b.start_dt) AS overlap_start, least(a.expiry_dt, b.expiry_dt) AS overlap_end,
       overlap_end - overlap_start AS overlap_days
FROM term_spans a JOIN term_spans b USING (pol_num)
WHERE pol_pk_a < pol_pk_b AND overlap_days > 0
