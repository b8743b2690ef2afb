-- Each conversation, in segments of 512 turns, from the point of view of everyone who speaks in it.
WITH numbered AS (
    SELECT conv_id, role, coalesce(text, '') AS text,
           row_number() OVER (
               PARTITION BY conv_id ORDER BY turn NULLS LAST, role NULLS FIRST, coalesce(text, '')
           ) - 1 AS place
    FROM conversations
), views AS (
    SELECT DISTINCT conv_id, role AS perspective FROM numbered WHERE role <> 'system'
), pieces AS (
    SELECT v.*, place, place // 512 AS segment,
           role IS NOT DISTINCT FROM perspective AS own, length(text || '<|im_end|>') AS learned,
           '<|im_start|>'
           || CASE WHEN role = perspective THEN 'assistant'
                   WHEN role = 'system' THEN 'system'
                   ELSE coalesce('user name=' || regexp_replace(role, '[ \t-\r]', '_', 'g'), 'user') END
           || chr(10) || text || '<|im_end|>' || chr(10) AS piece
    FROM views v JOIN numbered n ON n.conv_id IS NOT DISTINCT FROM v.conv_id
), placed AS (
    SELECT *, (sum(length(piece)) OVER (PARTITION BY conv_id, perspective ORDER BY place) - 1)::BIGINT AS stop
    FROM pieces
)
SELECT conv_id, segment, perspective, min(stop + 1 - length(piece)) AS "offset", count(*)::INT AS n_turns,
       string_agg(piece, '' ORDER BY place) AS text,
       list(own ORDER BY place) AS turn_mask,
       list({'start': stop - learned, 'end': stop} ORDER BY place) FILTER (own) AS loss_spans,
       (sum(learned) FILTER (own))::BIGINT AS n_loss_chars
FROM placed
GROUP BY conv_id, segment, perspective
