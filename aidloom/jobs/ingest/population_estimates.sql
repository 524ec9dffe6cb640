WITH texts AS (
    SELECT file_name, r.row_no, r.cells, [trim(title, $BLANKS) FOR title IN h.cells[1:48]] AS titles
    FROM sheet_rows r JOIN sheet_rows h USING (file_name, sheet)
    WHERE sheet = 'Estimates' AND h.row_no = 17 AND r.row_no BETWEEN 18 AND 22000
), typed AS (
    SELECT *, [try_cast(regexp_extract(cell, $NUMBER, 1) AS DOUBLE) FOR cell IN cells] AS numbers FROM texts
)
SELECT file_name, row_no,
    nullif(trim(cells[list_position(titles, 'Region, subregion, country or area *')], $BLANKS), '') AS location_name,
    try_cast(trunc(numbers[list_position(titles, 'Location code')]) AS BIGINT) AS location_code,
    try_cast(trunc(numbers[list_position(titles, 'Year')]) AS INT) AS year,
    numbers[list_position(titles, 'Total Population, as of 1 July (thousands)')] AS population_thousands,
    numbers[list_position(titles, 'Infant Mortality Rate (infant deaths per 1,000 live births)')] AS infant_mortality,
    numbers[list_position(titles, 'Life Expectancy at Birth, both sexes (years)')] AS life_expectancy
FROM typed
