-- Every carrier code in the data, all years, in code order, with its label.
SELECT op_carrier, op_carrier || ' - ' || coalesce(l.name, 'other carrier') AS carrier,
       CAST(row_number() OVER (ORDER BY op_carrier COLLATE "binary") AS INTEGER) AS rank
FROM (SELECT DISTINCT op_carrier FROM flights WHERE op_carrier IS NOT NULL) c
LEFT JOIN (  -- carrier display names by code
    VALUES
    ('AA', 'American Airlines'), ('AS', 'Alaska Airlines'), ('B6', 'JetBlue Airways'),
    ('CO', 'Continental Airlines (until 2011)'), ('DL', 'Delta Air Lines'), ('EV', 'ExpressJet'),
    ('F9', 'Frontier Airlines'), ('FL', 'AirTran Airways'), ('G4', 'Allegiant Air'),
    ('HA', 'Hawaiian Airlines'), ('MQ', 'Envoy Air (American Eagle)'), ('NK', 'Spirit Airlines'),
    ('NW', 'Northwest Airlines (until 2010)'), ('OH', 'PSA Airlines'), ('OO', 'SkyWest Airlines'),
    ('UA', 'United Airlines'), ('US', 'US Airways (until 2015)'), ('VX', 'Virgin America (until 2018)'),
    ('WN', 'Southwest Airlines'), ('XE', 'ExpressJet (Continental)'), ('YV', 'Mesa Airlines'),
    ('YX', 'Republic Airways'), ('9E', 'Endeavor Air')) AS l(code, name) ON l.code = op_carrier
