WITH busy AS (
    SELECT
        floor(start_latitude * 256)::INTEGER AS cell_lat,
        floor(start_longitude * 256)::INTEGER AS cell_lon,
        count(DISTINCT id) AS starts,
        row_number() OVER (ORDER BY cell_lat, cell_lon) AS node
    FROM {{located_activities}}
    GROUP BY cell_lat, cell_lon
    HAVING starts >= 3
), edges AS (
    SELECT one.node AS a, other.node AS b
    FROM busy AS one
    JOIN busy AS other ON abs(one.cell_lat - other.cell_lat) <= 1 AND abs(one.cell_lon - other.cell_lon) <= 1
)
SELECT
    cell_lat, cell_lon, starts,
    min_by(cell_lat, node) OVER region AS region_lat,
    min_by(cell_lon, node) OVER region AS region_lon,
    count(*) OVER region AS region_cells,
    sum(starts) OVER region::BIGINT AS region_starts
FROM busy JOIN {{connected_nodes}} USING (node)
WINDOW region AS (PARTITION BY component)
