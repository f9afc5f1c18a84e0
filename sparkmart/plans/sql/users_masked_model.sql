-- Live users with username, email and age masked by their declared policies.
select user_id,
       case when username is null then null else repeat('*', length(username)) end as username,
       case when email is null then null else '********' end as email,
       cast(null as smallint) as age, country, created_at, modified_at, _version, _synced_at
from ({{users_current}})
