-- Share of correct predictions of each usable stored classifier on the test images.
with usable as (
    select distinct on (image_id) *
    from labelled_images
    where len(pixels) = 3072
      and list_bool_and([p is not null and isfinite(p) for p in pixels])
), features as (
    select image_id, label, split, source, g,
           case when list_min(g) < list_max(g) then
               [(v - list_avg(g)) / sqrt(list_aggregate(g, 'var_pop')) for v in g]
           end as features
    from (
        select *, [(pixels[i] + pixels[i + 1024] + pixels[i + 2048]) / 3 for i in range(1, 1025)] as g
        from usable
    )
), committed as (
    select distinct model, version from model_versions where status = 'committed'
),
classifier_ok as (
    select model, version from classifier_weights
    where model in ('perceptron', 'sgd', 'passive_aggressive')
    group by model, version
    having count(*) = 10 and count(distinct class) = 10
       and bool_and(class between 0 and 9 and len(w) = 1024
                    and list_bool_and([x is not null and isfinite(x) for x in w]) and isfinite(b))
),
kmeans_ok as (
    select model, version from cluster_centroids
    where model = 'kmeans'
    group by model, version
    having count(*) >= 1 and min(cluster) = 0 and max(cluster) = count(*) - 1
       and count(distinct cluster) = count(*)
       and bool_and(len(centroid) = 3072 and list_bool_and([x is not null and isfinite(x) for x in centroid]))
),
chosen as (
    select model, max(version) as version
    from (select * from classifier_ok union all select * from kmeans_ok) u
    where (model, version) in (select (model, version) from committed)
    group by model
), eval_rows as (
    select * from features
    where features is not null and label between 0 and 9 and lower(trim(split)) = 'test'
),
weights as (
    select w.model, w.version, w.class, w.w, w.b
    from classifier_weights w join chosen using (model, version)
),
scores as (
    select e.image_id, e.label, m.model, m.version, m.class,
           list_inner_product(m.w, e.features) + m.b as score
    from eval_rows e cross join weights m
),
predictions as (
    select image_id, label, model, version, arg_max(class, struct_pack(s := score, neg := -class)) as prediction
    from scores group by all
)
select model, count(*) as n_rows, sum((label = prediction)::bigint) as n_correct,
       sum((label = prediction)::bigint) / count(*) as accuracy
from predictions group by model
