-- Cleaned circuits: names and locations repaired from UTF-8 read as Windows-1252.
WITH circuit_fields AS (
    SELECT circuitId, 'name' AS field, name AS v FROM circuits
    UNION ALL
    SELECT circuitId, 'location' AS field, location AS v FROM circuits
), circuit_bytes AS (
    -- Each character as its Windows-1252 byte: Latin-1 positions map to themselves,
    -- and this map holds the code page's characters at bytes 0x80-0x9F.
    SELECT circuitId, field, v,
           list_transform(string_split(v, ''), lambda c:
               CASE WHEN ord(c) < 128 OR ord(c) BETWEEN 160 AND 255 THEN ord(c)
                    ELSE MAP {'€': 128, '‚': 130, 'ƒ': 131, '„': 132, '…': 133, '†': 134,
                              '‡': 135, 'ˆ': 136, '‰': 137, 'Š': 138, '‹': 139, 'Œ': 140,
                              'Ž': 142, '‘': 145, '’': 146, '“': 147, '”': 148, '•': 149,
                              '–': 150, '—': 151, '˜': 152, '™': 153, 'š': 154, '›': 155,
                              'œ': 156, 'ž': 158, 'Ÿ': 159}[c] END) AS b
    FROM circuit_fields
), circuit_fixed AS (
    SELECT circuitId, field,
           coalesce(CASE WHEN list_count(b) = length(v)
                         THEN try(decode(from_hex(array_to_string(
                                  list_transform(b, lambda x: printf('%02X', x)), '')))) END,
                    v) AS v
    FROM circuit_bytes
), fixed AS (
    SELECT c.circuitId,
           (SELECT v FROM circuit_fixed f WHERE f.circuitId = c.circuitId AND f.field = 'name') AS name,
           (SELECT v FROM circuit_fixed f WHERE f.circuitId = c.circuitId AND f.field = 'location') AS location,
           c.country, c.lat, c.lng
    FROM circuits c
)
SELECT * FROM fixed
