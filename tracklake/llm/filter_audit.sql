with recursive looked as (
  select doc_id, coalesce(lang, '') as part, coalesce(text, '') as body,
    list_filter(regexp_split_to_array(coalesce(text, ''), '[ \t\n\x0b\f\r]+'), lambda w: w <> '') as words
  from documents
),
orders as (
  select '' as filter_order, 0 as step
  union all
  select filter_order || f, step + 1 from orders, unnest(['A', 'B', 'C', 'D', 'E']) as t(f) where not contains(filter_order, f)
),
failing as (
  select part,
    case when len(words) < 100 then 'A' else '' end
      || case when 100 * len(list_distinct(words)) < 80 * len(words) then 'B' else '' end
      || case when 100 * (length(body) - length(regexp_replace(body, '[A-Z]', '', 'g'))) > 10 * length(body) then 'C' else '' end
      || case when regexp_matches(body, '[#$%&*|]') then 'D' else '' end
      || case when doc_id > min(doc_id) over (partition by body) then 'E' else '' end as fails,
    coalesce(quality = 1, false) as good, coalesce(l.toxic = 1, false) as toxic
  from looked left join labels l using (doc_id)
),
sets as (
  select part, fails, count(*) as n, count(*) filter (where good) as good, count(*) filter (where toxic) as toxic
  from failing group by part, fails
),
steps as (
  select s.part, o.filter_order, k.step, substr(o.filter_order, k.step, 1) as f, substr(o.filter_order, 1, k.step - 1) as earlier, fails, n, good, toxic
  from sets s, (select filter_order from orders where step = 5) o, range(1, 6) as k(step)
),
judged as (
  select *, contains(fails, f) as hit, len(list_intersect(string_split(fails, ''), string_split(earlier, ''))) > 0 and fails <> '' and earlier <> '' as gone
  from steps
),
summed as (
  select part, filter_order, cast(step as integer) as step, f,
    cast(sum(case when not hit and not gone then n else 0 end) as bigint) as kept,
    cast(sum(case when hit and not gone then n else 0 end) as bigint) as removed,
    cast(sum(case when hit and gone then n else 0 end) as bigint) as redundant,
    cast(sum(case when fails = f then n else 0 end) as bigint) as unique_fails,
    cast(sum(case when hit and not gone then good else 0 end) as bigint) as good_lost,
    cast(sum(case when hit and not gone then toxic else 0 end) as bigint) as toxic_lost
  from judged group by part, filter_order, step, f
)
select part, filter_order, step, kept, removed, redundant, unique_fails, good_lost, toxic_lost,
  cast(sum(removed) over (partition by part, f) as bigint) as shapley
from summed
