SELECT disaster_group, disaster_type, count(*) AS n_rows FROM disasters GROUP BY 1, 2
