-- The discount class of each listed companion home policy.
SELECT class, unnest(homes) AS ho_lvl_typ
FROM (VALUES
    ('A Companion Home', ['HO_1', 'CONDO_1']),
    ('B Superpreferred Home', ['HO_2', 'CONDO_2']),
    ('C Preferred Home', ['HO_3', 'CONDO_3']),
    ('D Home', ['HO_4', 'CONDO_4']),
    ('E Companion Renter', ['RNTL_1']),
    ('F Renter Endorsement', ['RNTL_5']),
    ('G Other Renter', ['RNTL_2', 'RNTL_3'])
) classes(class, homes)
