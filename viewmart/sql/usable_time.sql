-- Whether time_stamp lies within years 1-9999.
time_stamp BETWEEN -62135596800 AND 253402300799
