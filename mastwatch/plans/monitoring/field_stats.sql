-- uses: shown
SELECT count(load) AS n, min(load) AS min_load, max(load) AS max_load, avg(load) AS mean_load,
       stddev_pop(load) AS std_load, greatest(min_load, mean_load - 5 * std_load) AS lo,
       least(max_load, mean_load + 5 * std_load) AS hi
FROM shown
