-- One report row per check of `totals`, which has an element_count and a map of failure counts.
SELECT * EXCLUDE (element_count, failures), unnest(map_keys(failures)) AS check_name, element_count,
       unnest(map_values(failures)) AS unexpected_count, unnest(map_values(failures)) = 0 AS success
FROM totals
