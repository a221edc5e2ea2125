WITH landed AS {{typed_order_updates}}
SELECT landed_at::DATE AS landed_day, count(*) AS received_rows,
       count(DISTINCT update_id) AS updates,
       count(DISTINCT update_id) FILTER (delay > 86400) AS late_updates,
       max(delay) AS max_delay_seconds,
       count(DISTINCT update_id) FILTER (overtaken) AS stale_updates
FROM (
    SELECT *, floor(epoch(landed_at - changed_at))::BIGINT AS delay,
           EXISTS (
               FROM landed AS other
               WHERE other.order_id = this.order_id AND other.landed_at < this.landed_at
                   AND (other.changed_at, other.update_id) > (this.changed_at, this.update_id)
           ) AS overtaken
    FROM landed AS this
)
GROUP BY ALL
