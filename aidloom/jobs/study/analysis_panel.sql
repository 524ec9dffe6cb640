SELECT * FROM assemble_panel WHERE year BETWEEN 1990 AND 2023
