"""Credentials whose parts are long; all of them are made up for the test."""

import re

import pytest

from ledgerkit.llm.secret_scan import RULES, scanner

JWT = f"eyJ{'hbGciOi' * 30}.eyJ{'zdWIiOiIx' * 90}.{'c2lnbmF0dXJl' * 4}"


@pytest.mark.parametrize("text", [
    f"before {JWT} after", f"é {JWT}", f"{'x' * 5000} {JWT}.{JWT}",
    f"password ={' ' * 300}hunter2hunter2 end", f"api_key{' ' * 2000}:{' ' * 2000}'0123456789'", f"token = {'Ab1+' * 3000}",
    f"-----BEGIN {'VERY ' * 100}PRIVATE KEY-----", "0a" * 5000, f"token={' ' * 3000}", f"secret: {'a' * 600}: password = {'b' * 700}"])
def test_long_credentials_are_found_whole(text):
    want = {(m.start(), m.end(), k) for k, rule in enumerate(RULES) for m in re.finditer(rule.pattern, text)
            if len(m[rule.group]) >= rule.at_least}
    assert set(scanner(RULES).spans(text)) == want
