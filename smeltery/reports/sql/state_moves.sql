WITH kept AS (
    SELECT id, valid_from,
           translate(trim(state_id, ' '), 'abcdefghijklmnopqrstuvwxyz',
                     'ABCDEFGHIJKLMNOPQRSTUVWXYZ') AS to_state
    FROM all_versions
    QUALIFY row_number() OVER (PARTITION BY id, valid_from ORDER BY run_tag DESC, state_id DESC) = 1
)
SELECT from_state, to_state, count(*) AS num_moves, count(DISTINCT id) AS num_customers,
       max(valid_from) AS last_move
FROM (
    SELECT *, lag(to_state) OVER (PARTITION BY id ORDER BY valid_from) AS from_state
    FROM kept WHERE to_state <> '')
WHERE from_state <> to_state
GROUP BY ALL
