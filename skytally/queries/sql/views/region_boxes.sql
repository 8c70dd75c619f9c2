SELECT *
FROM (VALUES
    (1, 'NORTH_AMERICA', -130, -60, 10, 70),
    (2, 'EUROPE', -15, 45, 35, 70),
    (3, 'ASIA', 60, 150, -10, 55),
    (4, 'SOUTH_AMERICA', -80, -35, -55, 15),
    (5, 'AFRICA', -20, 55, -35, 35),
    (6, 'OCEANIA', 110, 180, -50, -10),
    (7, 'OTHER', -180, 180, -90, 90)
) AS boxes (precedence, region, west, east, south, north)
