-- Distances to the centres of the baseline model.
SELECT *,
       [sqrt(((velocity - c[1]) / 86) ^ 2 + ((baro_altitude - c[2]) / 4400) ^ 2
             + ((vertical_rate - c[3]) / 7.2) ^ 2)
        FOR c IN [[80, 1000, -5], [150, 4000, 10], [160, 5000, -10], [230, 10000, 0],
                  [330, 13000, 5]]] AS distances,
       list_min(distances) AS score,
       list_position(distances, score)::BIGINT AS centroid_id
FROM feature_rows
