-- Subscribers after subscribe requests: new valid chat ids added with their smallest username.
WITH reqs AS (
    SELECT CASE WHEN regexp_full_match(chat_id, '-?[0-9]+') THEN TRY_CAST(chat_id AS BIGINT) END AS cid, username
    FROM subscription_requests
    WHERE action = 'subscribe'
), fresh AS (
    SELECT cid AS chat_id, min(username COLLATE "binary") AS username
    FROM reqs
    WHERE cid IS NOT NULL AND username IS NOT NULL AND cid NOT IN (SELECT chat_id FROM subscribers)
    GROUP BY cid
)
SELECT chat_id, username FROM subscribers
UNION ALL
SELECT chat_id, username FROM fresh
