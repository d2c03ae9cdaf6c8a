-- The archived events that have a device and a usable time.
SELECT * FROM event_archive WHERE device_id IS NOT NULL AND {{usable_time}}
