WITH points AS (FROM {series_points}) FROM {baselines_of_points}
