-- The stored facts with the UTC date and hour of their time, or null.
SELECT *, {{event_time}}::DATE AS date, hour({{event_time}})::INT AS hour FROM stored_views
