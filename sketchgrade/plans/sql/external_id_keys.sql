-- Keys of every distinct external id, with a check of the expected form.
SELECT external_id, string_split(external_id, '_')[1] AS activity_business_key, string_split(regexp_replace(external_id, '\.png$', ''), '_')[2] AS user_business_key,
       coalesce(regexp_full_match(external_id, '[^_]+_[^_]+\.png'), false) AS well_formed
FROM (SELECT DISTINCT external_id FROM annotations)
