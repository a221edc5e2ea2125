SELECT record_id, status, fields[1] AS review_id, fields[2] AS order_id, fields[3] AS review_score,
       fields[4] AS review_comment_title, fields[5] AS review_comment_message,
       times[1] AS review_creation_date, times[2] AS review_answer_timestamp
FROM (
    SELECT *, list_transform(fields[6:7], lambda time_text: {{parsed_time}}) AS times
    FROM {{classified_records}}
)
WHERE entity = 'order_reviews' AND status <> 'header'
