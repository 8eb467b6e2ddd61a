SELECT DISTINCT * FROM event_feed
