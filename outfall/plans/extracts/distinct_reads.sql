SELECT DISTINCT * FROM meter_reads
