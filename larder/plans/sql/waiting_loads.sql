-- with: latest_loads
SELECT * FROM latest_loads WHERE loaded_at > TIMESTAMPTZ '2025-07-01 00:00:00+00'
