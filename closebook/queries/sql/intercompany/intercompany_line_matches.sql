WITH combinations AS (FROM {line_combinations}) FROM {closest_of_combinations}
