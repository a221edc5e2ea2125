SELECT * FROM {{typed_reviews}} ANTI JOIN raw_review_updates USING (review_id)
UNION ALL
SELECT review_id, order_id, review_score, review_comment_title, review_comment_message,
       list_transform([COLUMNS('_(timestamp|date)$')], lambda time_text: {{parsed_time}})[1]
FROM raw_review_updates
QUALIFY change_type <> 'delete' AND row_number() OVER (
    PARTITION BY review_id ORDER BY changed_at DESC, update_id DESC
) = 1
