-- Announcements numbered pinned first, then newest first, then by body.
SELECT row_number() OVER (ORDER BY pinned DESC, created_at DESC, body) AS pos, body, pinned, created_at
FROM announcements
