SELECT * FROM merged_reads
