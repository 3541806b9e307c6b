-- Five unshuffled folds stratified by label, classes in order of first appearance.
with usable as (
    select distinct on (image_id) *
    from labelled_images
    where len(pixels) = 3072
      and list_bool_and([p is not null and isfinite(p) for p in pixels])
),
rows as (
    select image_id, label from usable
    where label between 0 and 9 and lower(trim(split)) = 'train' and list_min(pixels) < list_max(pixels)
),
classes as (
    select label, min(image_id) as first, count(*) as m from rows group by label
),
offsets as (
    select label, m, coalesce(sum(m) over (order by first rows between unbounded preceding and 1 preceding), 0) as o
    from classes
),
ranked as (
    select r.image_id, r.label, row_number() over (partition by r.label order by r.image_id) as j, o.o, o.m
    from rows r join offsets o using (label)
)
select image_id, label,
       (select count(*) from range(5) f(f)
        where (select sum(floor((o + m + 4 - g) / 5) - floor((o + 4 - g) / 5)) from range(f + 1) gg(g)) < j)::int as fold
from ranked
