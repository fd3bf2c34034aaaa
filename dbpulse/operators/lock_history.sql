-- Distinct sampled moments of sessions running statements that have text.
SELECT DISTINCT a.sample_time, a.sql_id, a.instance_number, a.blocking_session, a.user_id,
       a.module, t.sql_text
FROM session_samples a JOIN sql_texts t ON t.sql_id = a.sql_id
