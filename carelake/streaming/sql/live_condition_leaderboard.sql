SELECT * FROM condition_ranking WHERE rank <= 20
