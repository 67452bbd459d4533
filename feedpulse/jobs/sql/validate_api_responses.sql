SELECT response_id, endpoint,
       CASE WHEN coalesce(payload, '') = '' THEN 'no_payload'
            WHEN document IS NULL THEN 'invalid_json'
            WHEN n_records IS NULL THEN 'no_list'
            WHEN n_records = 0 THEN 'empty'
            ELSE 'ok' END AS status,
       n_records,
       if(payload IS NULL, response_id, min(response_id) OVER (PARTITION BY endpoint, payload)) AS first_response_id
FROM measured_responses
