-- Whether each card's name holds a surname with initials, and a business stem.
SELECT grp, mdm,
       coalesce(regexp_matches(regexp_replace(naimobj, '[\s\p{Z}\x0b\x1c-\x1f\x85]+', ' ', 'g'),
                               '[А-ЯЁ][а-яё-]+ [А-ЯЁ]\. ?[А-ЯЁ]\.'), false) AS has_person,
       -- Word stems of legal forms, trades, premises and institutions.
       coalesce(regexp_matches(lower(naimobj),
           'ао|ип|ооо|пао|авто|аптек|гостин|кафе|маг|магазин|ресто|сервис|строй|торг|помещен|склад|больн|гос|мбоу|управл|школ'
       ), false) AS has_business
FROM defobj
