-- The latest commit of each group in each partition.
SELECT group_id, partition_id, committed_offset
FROM consumer_commits
QUALIFY row_number() OVER (PARTITION BY group_id, partition_id ORDER BY committed_at DESC, committed_offset DESC) = 1
