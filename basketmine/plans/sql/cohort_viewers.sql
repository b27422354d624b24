-- Distinct user ids with a viewers row whose gender is exactly 'M'.
SELECT DISTINCT user_id FROM viewers WHERE gender = 'M'
