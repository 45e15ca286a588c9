-- The run's window: as_of is the day after the newest session date; the window is as_of-25 to as_of-1.
SELECT max(date) + 1 AS as_of, max(date) + 1 - 25 AS lo, max(date) AS hi FROM web_sessions
