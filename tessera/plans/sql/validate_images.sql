-- One status per distinct archived image: 'ok' or the first problem found.
select image_id,
       case when lower(trim(split)) in ('train', 'test') then lower(trim(split)) end as split_norm,
       case
           when pixels is null then 'missing_pixels'
           when len(pixels) <> 3072 then 'bad_width'
           when list_bool_or([p is null for p in pixels]) then 'null_pixel'
           when not list_bool_and([isfinite(p) for p in pixels]) then 'non_finite'
           when label is null or label not between 0 and 9 then 'bad_label'
           when lower(trim(split)) not in ('train', 'test') or split is null then 'bad_split'
           when list_min(pixels) = list_max(pixels) then 'flat'
           else 'ok'
       end as status
from (select distinct on (image_id) * from labelled_images)
