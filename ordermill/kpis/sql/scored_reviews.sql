-- The reviews with each of the three readings of their score.
-- DuckDB's decimals end at 38 digits; longer scores are tested against exact fractions instead.
SELECT *,
       if(review_score IN ('1', '2', '3', '4', '5'), try_cast(review_score AS INT), NULL)
           AS star_score,
       if(regexp_full_match(review_score, '\d+\.?\d*|\.\d+'),
          try_cast(review_score AS DOUBLE), NULL) AS unsigned_score,
       if(regexp_full_match(review_score, ' *[+-]?(\d+\.?\d*|\.\d+) *'),
          try_cast(review_score AS DECIMAL(38, 16)), NULL) AS signed_score
FROM {{typed_reviews}}
