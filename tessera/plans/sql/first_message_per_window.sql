-- First arrival per channel and five-second window, and how many it drops.
select channel, time_bucket(interval '5 seconds', received_at) as window_start,
       arg_min(msg_id, struct_pack(r := received_at, m := msg_id)) as msg_id,
       count(*) as n_messages, count(*) - 1 as n_dropped
from image_messages group by all
