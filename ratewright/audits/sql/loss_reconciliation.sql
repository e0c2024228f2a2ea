-- uses: scoped_records, claim_attach_once, claim_attach, quarter_slices, accqtr_combined
SELECT (period::VARCHAR)[:4]::INTEGER AS accident_year, cvg, ifnull(sum(COLUMNS('^(sc.*|un.*|over.*|no_.*|in_.*)')), 0) AS '\1'
FROM (
    SELECT acc_mo AS period, cvg, net_incurred AS scoped, if(cvg = 'OPTIONFRILLS', net_incurred, 0) AS unmapped FROM scoped_records
    UNION ALL BY NAME
    SELECT acc_mo AS period, cvg, if(periods = 0, inc_loss, 0) AS unattached, overcounted_loss AS overcounted FROM claim_attach_once
    UNION ALL BY NAME
    SELECT acc_mo AS period, cvg, inc_loss AS no_premium FROM claim_attach ANTI JOIN quarter_slices USING (pol_pk, yyyyqt)
    UNION ALL BY NAME
    SELECT yyyyqt AS period, cvg, loss AS in_exhibit FROM accqtr_combined
)
GROUP BY 1, 2 HAVING count(scoped) > 0
