SELECT
    update_id,
    claim.employee_id,
    holder.email,
    count(DISTINCT holder.employee_id) AS other_holders,
    min(holder.employee_id) AS first_holder
FROM {{cleaned_updates}} AS claim JOIN {{folded_people}} AS holder
    ON holder.email = lower(trim(claim.raw.email, ' ')) AND holder.employee_id <> claim.employee_id
GROUP BY ALL
