SELECT * FROM loads_above_mean
