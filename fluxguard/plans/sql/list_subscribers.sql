-- Current chat subscribers, unchanged.
SELECT chat_id, username FROM subscribers
