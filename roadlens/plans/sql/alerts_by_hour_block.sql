-- Clean incidents per hour_block.
SELECT hour_block, count(*) AS n FROM (<<clean_alerts>>) GROUP BY hour_block
