SELECT * FROM (VALUES
    (1, 'email', '[^@ ]+@[^@ ]+\.[A-Za-z]{2,}'),
    (2, 'phone', '(\(\d{3}\) |\d{3}-)\d{3}-\d{4}'),
    (3, 'card', '\d{4}([ -]?\d{4}){3}'),
    (4, 'ip', '\d{1,3}(\.\d{1,3}){3}'),
    (5, 'zip', '\d{5}(-\d{4})?'),
    (6, 'address', '\d+ .+ (St|Street|Ave|Rd|Lane|Drive|Way)')
) t(precedence, class, pattern)
