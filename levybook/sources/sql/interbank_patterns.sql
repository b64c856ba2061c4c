-- The numbers of clearing and correspondent accounts: a currency code, anything, and an ending.
SELECT currency || '%' || unnest(endings) AS pattern, currency
FROM (VALUES
    ('NGN', ['2509558', '2528070', '2528071', '2527084', '2508303', '1210001',
             '2508058', '2508065', '1931114', '1211001', '1614059', '1931151']),
    ('USD', ['1220433', '1220434']),
    ('GBP', ['1220432', '1220434']),
    ('EUR', ['1220432', '1220435'])
) AS listed(currency, endings)
