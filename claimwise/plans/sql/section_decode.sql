SELECT DISTINCT section, range_start, range_end FROM proc_ranges WHERE seq = 353
