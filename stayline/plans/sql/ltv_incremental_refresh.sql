-- Each inner WITH hides the stored contracts behind the merged ones.
WITH merged AS (
  SELECT m.*, s.total_charges FROM ${subscription_merge} m JOIN subscriptions s USING (subscription_id)
), rebilled AS (
  WITH subscriptions AS (FROM merged)
  SELECT merged.* REPLACE (
           if(last_change_id IS NULL, merged.total_charges, fresh.total_charges) AS total_charges)
  FROM merged JOIN ${total_charges_update} fresh USING (subscription_id)
), valued AS (
  WITH subscriptions AS (FROM rebilled) FROM ${customer_ltv}
)
SELECT *, EXISTS (FROM merged m WHERE m.customer_id = v.customer_id AND last_change_id IS NOT NULL)
          AS refreshed
FROM valued v
