-- uses: quarter_calendar, quarter_slices
SELECT quarter_calendar.*, count(veh_unit_pk) AS slices, count(DISTINCT veh_unit_pk) AS vehicles,
       count(DISTINCT pol_pk) AS terms, ifnull(sum(ee), 0) AS ee
FROM quarter_calendar LEFT JOIN quarter_slices USING (yyyyqt)
GROUP BY ALL
