SELECT date,
       (sign(total) * ((floor(abs(total) * 2000)::HUGEINT + scored) // (2 * scored)) * 0.001)
           ::DECIMAL(18, 3) AS avg_review_score,
       n_reviews
FROM (
    SELECT ifnull(review_creation_date, review_answer_timestamp)::DATE AS date,
           sum(signed_score) AS total, nullif(count(signed_score), 0) AS scored,
           count(*) AS n_reviews
    FROM {{scored_reviews}}
    WHERE review_score <> ''
    GROUP BY ALL
)
ORDER BY date NULLS LAST
