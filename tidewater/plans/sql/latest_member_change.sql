SELECT member_id, binlog_offset, op, change_time, member_level, area_code, nickname
FROM member_changes
QUALIFY row_number() OVER (PARTITION BY member_id ORDER BY binlog_offset DESC) = 1
