SELECT review_id, order_id, review_score, review_comment_title, review_comment_message,
       list_transform([COLUMNS('_(timestamp|date)$')], lambda time_text: {{parsed_time}})[1]
FROM raw_order_reviews
