SELECT msg_offset, msg_key, msg_value, reason
FROM @checked_messages
WHERE reason IS NOT NULL
