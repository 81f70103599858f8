SELECT log_id, member_id, platform, app_version, event_value FROM track_logs
WHERE platform IN ('ios', 'android') AND page_url LIKE '/sku/detail%'
  AND regexp_matches(app_version, '^7\.[0-9]+\.') AND member_id IS NOT NULL
  AND event_value BETWEEN 100 AND 500
