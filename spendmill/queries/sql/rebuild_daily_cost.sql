SELECT cost_day, cost_end_day, servicename, servicecategory, region, availabilityzone, resourceid,
       resourcename, resourcetype, compartmentid, compartmentname, path AS compartmentpath,
       subaccountid, subaccountname, chargecategory, chargesubcategory, billingcurrency, tags,
       daily_effectivecost, daily_billedcost, daily_listcost, daily_usage, daily_attributedcost
FROM daily LEFT JOIN tree ON id = compartmentid
