-- uses: scoped_records
SELECT * EXCLUDE (net_paid, net_incurred, cvg) FROM scoped_records
