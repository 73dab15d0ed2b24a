-- Chances of moving between tiers, 1 to 12 runs ahead.
-- uses: history_diffs
WITH RECURSIVE tiers (tier) AS (
    VALUES ('Green'), ('Yellow'), ('Red')
), moves AS (
    SELECT
        a.tier AS from_rag, b.tier AS to_rag,
        (SELECT count(*) FROM history_diffs
         WHERE prior_rag = a.tier AND current_rag = b.tier) AS seen
    FROM tiers a, tiers b
), steps AS (
    SELECT
        *,
        coalesce(seen / nullif(sum(seen) OVER (PARTITION BY from_rag), 0),
                 if(from_rag = to_rag, 1, 0))
            AS chance
    FROM moves
), ahead AS (
    SELECT 1 AS runs_ahead, from_rag, to_rag, chance AS probability FROM steps
    UNION ALL
    SELECT a.runs_ahead + 1, a.from_rag, s.to_rag, sum(a.probability * s.chance)
    FROM ahead a JOIN steps s ON s.from_rag = a.to_rag
    WHERE a.runs_ahead < 12
    GROUP BY ALL
)
SELECT
    runs_ahead, from_rag, to_rag, seen AS observed_moves, probability,
    probability * (
        SELECT count(*) FROM winning_records
        WHERE rag_status = from_rag AND run_no = (SELECT max(run_no) FROM scorecard_history)
    ) AS expected_suppliers
FROM ahead JOIN moves USING (from_rag, to_rag)
