WITH sorted (measure, side, pct, known) AS (
    SELECT 'area', 'upper', 99, list(area ORDER BY area) FROM units WHERE area IS NOT NULL
    UNION ALL
    SELECT 'rooms', 'upper', 99, list(rooms ORDER BY rooms) FROM units WHERE rooms IS NOT NULL
    UNION ALL
    SELECT 'balconies', 'upper', 99, list(balconies ORDER BY balconies)
    FROM units WHERE balconies IS NOT NULL
    UNION ALL
    SELECT 'ceiling_height', unnest(['upper', 'lower']), unnest([99, 1]),
           list(ceiling_height ORDER BY ceiling_height)
    FROM units WHERE ceiling_height IS NOT NULL
), bounds AS (
    SELECT *, known[(pct * len(known) + 99) // 100] AS bound FROM sorted
)
SELECT measure,
       side,
       coalesce(len(known), 0) AS measured,
       bound,
       coalesce(len([v FOR v IN known IF if(side = 'upper', v >= bound, v <= bound)]), 0) AS units_cut
FROM bounds
