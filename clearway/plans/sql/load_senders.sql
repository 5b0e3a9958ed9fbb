SELECT * FROM senders_loaded
