-- For dialogues in which no 512 turns exceed 4 MB, so that no part is split into pieces.
WITH messages AS (
    SELECT DISTINCT conv_id, turn, role, coalesce(text, '') AS said FROM conversations
), lines AS (
    SELECT conv_id, perspective, floor(turn / 512) AS part, turn,
           md5(concat_ws(chr(10), role, said)) AS tie, role = perspective AS own,
           '<|im_start|>' || CASE
               WHEN own THEN 'assistant'
               WHEN role = 'system' THEN 'system'
               ELSE concat('user', ' name=' || regexp_replace(replace(role, '<|', '< |'),
                                                              '[\s\v]', '_', 'g'))
           END || chr(10) AS header,
           header || replace(said, '<|', '< |') || '<|im_end|>' || chr(10) AS line
    FROM messages
    JOIN (SELECT DISTINCT conv_id, role AS perspective FROM messages WHERE role <> 'system')
        USING (conv_id)
), placed AS (
    SELECT *, (sum(length(line)) OVER in_part)::BIGINT AS reached
    FROM lines
    WINDOW in_part AS (PARTITION BY conv_id, perspective, part ORDER BY turn, tie)
)
SELECT conv_id, perspective, min(turn) AS first_turn, 0::BIGINT AS piece, count(*) AS n_messages,
       string_agg(line, '' ORDER BY reached) AS text,
       coalesce(list({'start': reached - length(line) + length(header), 'end': reached - 1}
                     ORDER BY reached) FILTER (own), []) AS loss_spans,
       coalesce(sum(length(line) - length(header) - 1) FILTER (own), 0)::BIGINT AS loss_chars
FROM placed
GROUP BY conv_id, perspective, part
