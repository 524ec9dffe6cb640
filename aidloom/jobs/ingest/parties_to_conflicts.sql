WITH sides AS (
    SELECT conflict_id, year, 'a' AS side, coalesce(string_split(gwno_a, ', '), [NULL]) AS pieces FROM conflicts
    UNION
    SELECT conflict_id, year, 'b', coalesce(string_split(gwno_b, ', '), [NULL]) FROM conflicts
), entries AS (
    SELECT conflict_id, year, side, generate_subscripts(pieces, 1)::INT AS piece_no, unnest(pieces) AS piece
    FROM sides
)
SELECT *, try_cast(trunc(try_cast(regexp_extract(piece, $NUMBER, 1) AS DECIMAL(38, 9))) AS BIGINT) AS gwcode
FROM entries
