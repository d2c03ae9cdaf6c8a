-- time_stamp as a UTC date and time, or null.
make_timestamp(CASE WHEN {{usable_time}} THEN time_stamp END * 1000000)
