-- The UTC time that the enclosing query's time_text names, or null unless it is valid ISO 8601.
CASE
    WHEN regexp_full_match(trim(time_text, ' '),
        '\d{4}-\d\d-\d\d([ T]([01]\d|2[0-3]):\d\d(:\d\d(\.\d+)?)?( ?(Z|[+-]\d\d(:?\d\d)?))?)?')
    THEN try_cast(
        regexp_replace(
            regexp_replace(trim(time_text, ' '), '^(.{16})([ Z+-])', '\1:00\2'), ' ([Z+-])', '\1'
        ) AS TIMESTAMPTZ
    ) AT TIME ZONE CASE
        WHEN regexp_matches(time_text, ':.*[Z+-]') THEN 'UTC' ELSE current_setting('TimeZone')
    END
END
