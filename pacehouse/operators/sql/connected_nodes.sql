-- For the enclosing statement's edges (a, b), given in both directions: the least node that each node reaches.
WITH RECURSIVE reached (node, origin) AS (
    SELECT a, a FROM edges GROUP BY a HAVING a <= min(b)
    UNION
    SELECT b, origin FROM reached JOIN edges ON a = node WHERE b > origin
)
SELECT node, min(origin) AS component FROM reached GROUP BY node
